SELECT *, try_strptime(regexp_extract(folder, '^\d{4}_\d\d_\d\d'), '%Y_%m_%d')::DATE AS snapshot_date
FROM listings
