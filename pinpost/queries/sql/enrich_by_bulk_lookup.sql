WITH {{points}},
{{bulk_outcomes}},
served AS (FROM outcomes QUALIFY point_no = min(point_no) OVER (PARTITION BY reply_id, lat, lon + 0)),
{{settled}}
SELECT lat, lon, {{result_columns}} FROM settled
