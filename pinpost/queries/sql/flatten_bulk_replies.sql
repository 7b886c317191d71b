WITH {{bulk_outcomes}}
SELECT reply_id, point_no, lat, lon, {{result_columns}} FROM outcomes
