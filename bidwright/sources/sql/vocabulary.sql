SELECT word, arg_min(vec, line_no) AS vec, min(line_no) AS line_no, count(*) AS n_lines
FROM (
    SELECT line_no, fields[1] AS word, list_transform(fields[2:], lambda text: parse_number(text)) AS vec
    FROM (SELECT line_no, string_split(trim(line, E' \t\r\n'), ' ') AS fields FROM word_model)
) parsed
WHERE len(parsed.vec) = 10 AND list_count(parsed.vec) = 10
GROUP BY word
