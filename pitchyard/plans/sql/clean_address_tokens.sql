-- Every distinct raw address with 'null' tokens removed and outer white space trimmed.
SELECT raw_address,
       nullif(regexp_replace(replace(raw_address, 'null', ''),
                             '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS clean_address
FROM (SELECT DISTINCT t.address AS raw_address
      FROM (SELECT unnest(teams) AS t FROM team_envelopes)
      WHERE t.address IS NOT NULL)
