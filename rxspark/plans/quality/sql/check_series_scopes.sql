-- The drugs and the organisation of each check series.
SELECT * FROM (VALUES
    ('presentation_by_all', '0501013B0AAAAAA', NULL, NULL),
    ('chemical_by_all', '0407010F0.*', NULL, NULL),
    ('bnf_section_by_all', '0702.*', NULL, NULL),
    ('presentation_by_one_practice', '0703021Q0BBAAAA', 'A81015', NULL),
    ('chemical_by_one_practice', '0212000AA.*', 'A81015', NULL),
    ('multiple_chemicals_by_one_practice', '(0212000B0|0212000C0|0212000M0|0212000X0|0212000Y0).*', 'C85020', NULL),
    ('bnf_section_by_one_practice', '0304.*', 'L84077', NULL),
    ('presentation_by_one_ccg', '0403030E0AAAAAA', NULL, '10Q'),
    ('chemical_by_one_ccg', '0212000AA.*', NULL, '10Q'),
    ('bnf_section_by_one_ccg', '0801.*', NULL, '10Q')
) scopes(test_name, drugs, of_practice, of_ccg)
