SELECT id, s.postcode,
       CASE WHEN g.postcode IS NULL THEN 'unlisted'
            WHEN if(isnan(s.result_lat), NULL, s.result_lat) IS DISTINCT FROM if(isnan(g.result_lat), NULL, g.result_lat)
              OR if(isnan(s.result_lon), NULL, s.result_lon) IS DISTINCT FROM if(isnan(g.result_lon), NULL, g.result_lon) THEN 'moved'
            WHEN s.admin_district IS DISTINCT FROM g.admin_district
              OR s.region IS DISTINCT FROM g.region THEN 'reassigned' END AS problem
FROM stored_postcodes s LEFT JOIN gazetteer g
  ON g.postcode = translate(trim(s.postcode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE s.postcode IS NOT NULL AND problem IS NOT NULL
