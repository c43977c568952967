SELECT file_name, pid, arg_max(vec, line_no) AS vec, max(line_no) AS line_no
FROM (
    SELECT *, fields[1] AS pid, list_transform(fields[if(is_csv, 3, 2):], lambda text: parse_number(text)) AS vec
    FROM (
        SELECT *, file_name = 'products.csv' AS is_csv,
               string_split(trim(line, E' \t\r\n'), if(is_csv, ',', ' ')) AS fields
        FROM product_model
        WHERE file_name IN ('products.txt', 'products.csv')
    )
) parsed
WHERE pid <> '' AND len(parsed.vec) = 10 AND list_count(parsed.vec) = 10
GROUP BY file_name, pid
