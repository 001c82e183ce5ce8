-- uses: typed_documents
SELECT * EXCLUDE (_id) FROM typed_documents
