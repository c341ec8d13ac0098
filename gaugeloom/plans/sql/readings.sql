-- The measurements with the value that their archive studies.
SELECT *, if(archive = 'ground', altitude, level) AS target FROM measurements
