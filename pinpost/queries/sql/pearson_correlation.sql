WITH {{float_pairs}},
compared AS (FROM pairs)
{{correlations}}
