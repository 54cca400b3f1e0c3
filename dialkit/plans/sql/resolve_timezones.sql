-- Time-zone id of each staged row: exact offset or code match, NULL as offset 3 / MSK, else MSK.
SELECT ip.import_id, ip.timezone,
       coalesce((SELECT min(z.id) FROM time_zone z
                 WHERE z.utc_offset = coalesce(ip.timezone, '3') OR z.code = coalesce(ip.timezone, 'MSK')),
                (SELECT min(id) FROM time_zone WHERE code = 'MSK')) AS timezone_id
FROM import_phones ip
