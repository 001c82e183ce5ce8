-- uses: reconciled_rows
SELECT * EXCLUDE (longitude, latitude) FROM reconciled_rows
