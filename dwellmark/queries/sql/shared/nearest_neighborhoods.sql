-- uses: nearest_units
SELECT * FROM nearest_units WHERE tipus_ua = 'BARRI'
