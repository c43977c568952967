-- One row per occurrence of a vocabulary word in an ad text.
SELECT ad_id, pid, vec
FROM (SELECT ad_id, pid, unnest(regexp_split_to_array(ad_text, '[ \t\r\n]+')) AS word FROM ad_texts)
JOIN vocabulary USING (word)
