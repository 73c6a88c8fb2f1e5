-- Every importer with its source and file pattern.
SELECT * FROM (VALUES
    ('bnf_codes', 'bnf_codes.csv'),
    ('ccg_boundaries', 'ccg_boundaries.*\.kml'),
    ('patient_list_weightings', 'prescribing_units.xlsx'),
    ('adqs', 'adqs_.*csv'),
    ('ccg_details', 'eccg.csv'),
    ('practice_details', 'epraccur.csv'),
    ('nhs_postcode_file', 'gridall\.csv'),
    ('prescribing_metadata', 'T\d+CHEM.*\.CSV'),
    ('prescribing_metadata', 'T\d+ADDR.*\.CSV'),
    ('prescribing', '.*Detailed_Prescribing_Information.csv'),
    ('prescribing', '.*Detailed_Prescribing_Information_formatted.CSV'),
    ('dispensing_practices', 'dispensing_practices.*\.csv'),
    ('patient_list_size', 'patient_list_size_new.csv')
) importers(source_id, pattern)
