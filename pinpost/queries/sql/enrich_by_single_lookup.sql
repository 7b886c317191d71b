WITH {{points}},
{{single_outcomes}},
served AS (FROM outcomes),
{{settled}}
SELECT lat, lon, {{result_columns}}, attempts FROM settled
