-- uses: formatted_listings
SELECT property_code, folder, year, neighborhood, municipality, price, size, floor, has_lift, status,
       typology
FROM formatted_listings
