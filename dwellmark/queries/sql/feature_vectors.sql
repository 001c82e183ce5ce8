-- uses: split_features, category_index
WITH known AS (
    SELECT map(list(feature), list(ordered)) AS of
    FROM (SELECT feature, list(value ORDER BY value_index) AS ordered FROM category_index GROUP BY ALL)
)
SELECT property_code, folder, side, price,
       COLUMNS(['bathrooms', 'distance', 'floor', 'has_lift', 'has_plan', 'has_video', 'num_photos',
                'rooms', 'size', 'year', 'nof_incidents', 'pop', 'rfd'])::DOUBLE,
       list_position(of['exterior'] || [exterior::VARCHAR], exterior::VARCHAR) - 1e0 AS exterior_indexed,
       list_position(of['neighborhood'] || [neighborhood], neighborhood) - 1e0 AS neighborhood_indexed,
       list_position(of['property_type'] || [property_type], property_type) - 1e0 AS property_type_indexed,
       list_position(of['status'] || [status::VARCHAR], status::VARCHAR) - 1e0 AS status_indexed
FROM split_features, known
