SELECT _id, document
FROM (SELECT _id, try_cast(doc AS JSON) AS document FROM listing_documents)
WHERE json_type(document) = 'OBJECT'
