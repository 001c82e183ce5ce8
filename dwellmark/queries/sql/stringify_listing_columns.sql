SELECT property_code, folder, price, floor,
       CASE exterior WHEN true THEN 'True' WHEN false THEN 'False' END AS exterior,
       CASE new_development_finished WHEN true THEN 'True' WHEN false THEN 'False' END
           AS new_development_finished,
       json_merge_patch('{}', to_json(detailed_type))::VARCHAR AS detailed_type,
       json_merge_patch('{}', to_json(suggested_texts))::VARCHAR AS suggested_texts
FROM listings
