-- uses: stable_keys
SELECT id AS id_sender, value AS name_sender, added_on FROM stable_keys WHERE field = 'nameOrig'
