-- Half-years in the manifest or among landed rail archives, and which side lacks them.
WITH named AS (
  SELECT annee, semestre, bool_or(reseau_ferre IS NOT NULL) AS named FROM archive_index GROUP BY ALL
),
landed AS (
  SELECT regexp_extract(path, '-([0-9]{4})-S[12]\.zip$', 1) AS annee,
         regexp_extract(path, '-[0-9]{4}-(S[12])\.zip$', 1) AS semestre, count(*) AS n
  FROM landed_files WHERE regexp_matches(path, '-[0-9]{4}-S[12]\.zip$') GROUP BY ALL
)
SELECT coalesce(n.annee, l.annee) AS annee, coalesce(n.semestre, l.semestre) AS semestre,
       coalesce(n.named, false) AS named, coalesce(l.n, 0) AS n_landed,
       CASE WHEN n.named AND l.n > 0 THEN 'landed' WHEN n.named THEN 'missing'
            WHEN l.n > 0 THEN 'unnamed' ELSE 'no_archive' END AS status
FROM named n FULL JOIN landed l ON n.annee = l.annee AND n.semestre = l.semestre
