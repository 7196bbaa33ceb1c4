-- uses: load_identifier, load_member
SELECT DISTINCT member_identifier, identification_number
FROM load_identifier SEMI JOIN load_member USING (member_identifier)
WHERE id_type_code = 'IT002'
