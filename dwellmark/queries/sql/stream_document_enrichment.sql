-- uses: typed_documents, area_incidents, area_income
SELECT _id, property_code, neighborhood, typed_documents.year, price, nof_incidents, pop, rfd
FROM typed_documents
LEFT JOIN area_incidents USING (neighborhood, year)
LEFT JOIN area_income USING (neighborhood, year)
