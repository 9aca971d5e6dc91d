SELECT script_id, tuple_no,
       texts[1] AS htsnum,
       texts[2] AS chapter99,
       texts[3] AS countryoforigin,
       texts[4] AS starteffdate,
       texts[5] AS endeffdate,
       texts[6] AS tarifftype,
       texts[7] AS tariffgroup,
       texts[8] AS requiredstatuscode,
       texts[9] AS validationlevel,
       texts[10] AS exportdate
FROM file_tuples
