SELECT _id, count(*) AS copies, count(DISTINCT [doc]) AS versions, max(doc) AS doc
FROM listing_documents
GROUP BY _id
