SELECT msg_id, arrived, parse_time(stamp) AS ts, doc ->> 'productId' AS pid,
       try_cast(doc ->> 'bidPrice' AS DOUBLE) AS bid_price
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc, doc ->> 'timeStamp' AS stamp FROM bid_feed)
WHERE ts IS NOT NULL AND json_type(doc, '$.productId') = 'VARCHAR' AND pid <> ''
  AND json_type(doc, '$.bidPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(bid_price)
