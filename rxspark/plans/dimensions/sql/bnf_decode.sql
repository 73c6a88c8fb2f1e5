-- The newest name of each level of the drug code of every prescribing row.
SELECT id, bnf_code, chapter, section, para, subpara, chemical, product, presentation
FROM prescribing
LEFT JOIN (
    SELECT DISTINCT ON (chapter_code) chapter_code, chapter FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON chapter_code = left(bnf_code, 2)
LEFT JOIN (
    SELECT DISTINCT ON (section_code) section_code, section FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON section_code = left(bnf_code, 4)
LEFT JOIN (
    SELECT DISTINCT ON (para_code) para_code, para FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON para_code = left(bnf_code, 6)
LEFT JOIN (
    SELECT DISTINCT ON (subpara_code) subpara_code, subpara FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON subpara_code = left(bnf_code, 7)
LEFT JOIN (
    SELECT DISTINCT ON (chemical_code) chemical_code, chemical FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON chemical_code = left(bnf_code, 9)
LEFT JOIN (
    SELECT DISTINCT ON (product_code) product_code, product FROM bnf_codes ORDER BY folder DESC, row_id DESC
) ON product_code = left(bnf_code, 11)
LEFT JOIN (
    SELECT DISTINCT ON (presentation_code) presentation_code, presentation
    FROM bnf_codes
    ORDER BY folder DESC, row_id DESC
) ON presentation_code = bnf_code
