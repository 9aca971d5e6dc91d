SELECT *,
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
FROM (
    SELECT work_item_id, tariff_rules AS original, list_transform(
      [htsnum, chapter99, countryoforigin,
       strftime(starteffdate, '%Y-%m-%d %H:%M:%S'),
       strftime(endeffdate, '%Y-%m-%d %H:%M:%S'),
       tarifftype, tariffgroup, requiredstatuscode, validationlevel,
       strftime(exportdate, '%Y-%m-%d %H:%M:%S')], lambda text: coalesce(text, '')) AS texts
    FROM tariff_rules
)
