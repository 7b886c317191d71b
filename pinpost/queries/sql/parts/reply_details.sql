coalesce(failure IS NOT NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599, false) AS bad,
coalesce(failure IS NOT NULL OR http_status >= 400, false) AS failed,
if(json_valid(body), body, NULL)::JSON AS doc,
if(json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> 'status' AS BIGINT), NULL) AS status
