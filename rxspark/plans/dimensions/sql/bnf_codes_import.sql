-- Every code of every edition of the drug classification, with its newest name and parent.
WITH wide AS (
    SELECT folder, row_id, [chapter, section, para, subpara, chemical, product, presentation] AS names,
           [chapter_code, section_code, para_code, subpara_code, chemical_code, product_code, presentation_code]
               AS codes
    FROM bnf_codes
), offers AS (
    SELECT ['chapter', 'section', 'para', 'subpara', 'chemical', 'product', 'presentation'][depth] AS level,
           codes[depth] AS code, names[depth] AS name,
           list_filter(codes[:depth - 1], lambda c: trim(c, ' ') != '')[-1] AS parent_code, folder, row_id
    FROM wide, range(1, 8) r(depth)
    WHERE trim(codes[depth], ' ') != ''
)
SELECT level, code, name, parent_code, min(folder) OVER same_code AS first_folder,
       folder != (SELECT max(folder) FROM bnf_codes) AS withdrawn
FROM offers
WINDOW same_code AS (PARTITION BY level, code)
QUALIFY row_number() OVER (same_code ORDER BY folder DESC, row_id DESC) = 1
