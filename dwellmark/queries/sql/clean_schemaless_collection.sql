-- uses: readable_documents
WITH distinct_rows AS (
    SELECT DISTINCT _id, list_sort([
        {'key': key, 'text': json_extract_string(document, '/' || key)} FOR key IN json_keys(document)
        IF json_extract_string(document, '/' || key) NOT IN ('None', 'nan', 'NaN')]) AS pairs
    FROM readable_documents
)
SELECT field, count(*) AS distinct_rows,
       count_if(NOT list_contains([pair.key FOR pair IN pairs], field))::BIGINT AS missing_rows,
       missing_rows * 5 <= count(*) * 4 AS kept, count(DISTINCT _id) AS rows_written
FROM (SELECT DISTINCT unnest(json_keys(document)) AS field FROM readable_documents), distinct_rows
GROUP BY field
