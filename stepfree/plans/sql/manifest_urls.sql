-- Rail archive URLs of the manifest; entries without a rail archive are skipped.
SELECT annee, semestre, reseau_ferre.url AS url FROM archive_index WHERE reseau_ferre IS NOT NULL
