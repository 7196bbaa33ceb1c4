-- uses: load_address
SELECT * FROM load_address WHERE address_type_name = 'Residential' AND address_type = ''
