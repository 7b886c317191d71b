replies AS (SELECT *, {{reply_details}} FROM (SELECT DISTINCT ON (reply_id) * FROM lookup_replies))
