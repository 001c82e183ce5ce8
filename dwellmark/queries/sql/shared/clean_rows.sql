-- uses: dated_rows
SELECT property_code, folder, landed_at, snapshot_date, rooms, bathrooms, num_photos, exterior,
       has_plan, has_video, top_new_development, new_development_finished,
       [number FOR number IN [COLUMNS(['price', 'size', 'latitude', 'longitude', 'parking_price'])]
        IF NOT isnan(number)][1],
       nullif(nullif(COLUMNS([
           'distance', 'floor', 'has_lift', 'status', 'property_type', 'municipality', 'district',
           'neighborhood', 'address', 'typology', 'sub_typology', 'title', 'subtitle',
           'external_reference', 'description']), 'None'), 'nan')
FROM (SELECT *, detailed_type.*, suggested_texts.* FROM dated_rows)
