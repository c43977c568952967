SELECT tag, count(*) AS cnt FROM (SELECT unnest(topic) AS tag FROM tag_ticks) WHERE tag <> '' GROUP BY tag
