-- The prescribing rows of the three sample months.
SELECT * FROM prescribing WHERE month IN (DATE '2011-02-01', DATE '2016-02-01', DATE '2017-02-01')
