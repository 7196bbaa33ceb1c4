WITH named AS (
    SELECT other_insurance_company_name AS company_name,
           string_split(replace(other_insurance_company_name, '.', '_'), '_') AS pieces,
           count(*) AS row_count
    FROM other_insurance
    WHERE deleted_flag IS DISTINCT FROM 'Y' AND other_insurance_company_name IS NOT NULL
    GROUP BY ALL
)
SELECT company_name,
       len(pieces)::int AS piece_count,
       if(piece_count <= 4, nullif(pieces[-3][:107], ''), NULL) AS carrier_name,
       if(piece_count <= 4, nullif(pieces[-2][:4], ''), NULL) AS carrier_code,
       if(piece_count <= 4, nullif(pieces[-1][:4], ''), NULL) AS coverage_scope_code,
       row_count
FROM named
