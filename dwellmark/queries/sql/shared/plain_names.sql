SELECT raw_name, trim(regexp_replace(
           strip_accents(lower(raw_name)), '[\s\p{Z}''’–-]+', ' ', 'g'), ' ') AS plain_name
FROM (SELECT unnest([address, municipality, neighborhood]) AS raw_name FROM listings
      UNION SELECT nom_barri FROM incidents)
WHERE raw_name NOT IN ('None', 'nan')
