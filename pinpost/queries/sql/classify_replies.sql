WITH {{single_outcomes}}
SELECT reply_id, lat, lon, {{result_columns}} FROM outcomes
