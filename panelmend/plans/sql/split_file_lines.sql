-- The non-empty lines of each file as lists of fields; the header has record_no 0.
WITH trimmed AS (
    SELECT file_name, line_no, rtrim(
        if(line_no = min(line_no) OVER (PARTITION BY file_name), regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
        chr(13)
    ) AS text
    FROM credit_file_lines
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
    len(regexp_extract_all(text, '"')) % 2 = 1 AS unpaired_quote,
    list_transform(
        regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: if(
            starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
            field
        )
    ) AS fields,
    {{expected_headers}} AS expected
FROM trimmed
WHERE text <> ''
