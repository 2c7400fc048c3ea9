-- All node classes in one generic view with a property map.
SELECT * FROM (SELECT 'drug' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'allDatasets', 'v': allDatasets}, {'k': 'casNumber', 'v': casNumber}, {'k': 'description', 'v': description}, {'k': 'domainIds', 'v': domainIds}, {'k': 'drugCategories', 'v': drugCategories}, {'k': 'drugGroups', 'v': drugGroups}, {'k': 'indication', 'v': indication}, {'k': 'iupacName', 'v': iupacName}, {'k': 'primaryDataset', 'v': primaryDataset}, {'k': 'sequences', 'v': sequences}, {'k': 'synonyms', 'v': synonyms}, {'k': 'inchi', 'v': inchi}, {'k': 'molecularFormula', 'v': molecularFormula}, {'k': 'smiles', 'v': smiles}, {'k': 'version', 'v': 'v5.1'}, {'k': 'source', 'v': 'drugbank'}, {'k': 'licence', 'v': 'CC BY-NC 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM drug) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'disorder' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'domainIds', 'v': domainIds}, {'k': 'synonyms', 'v': synonyms}, {'k': 'icd10', 'v': icd10}, {'k': 'description', 'v': description}, {'k': 'version', 'v': 'release 2022-03-01'}, {'k': 'source', 'v': 'mondo'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM disorder) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'gene' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'domainIds', 'v': domainIds}, {'k': 'synonyms', 'v': synonyms}, {'k': 'approvedSymbol', 'v': approvedSymbol}, {'k': 'symbols', 'v': symbols}, {'k': 'description', 'v': description}, {'k': 'chromosome', 'v': chromosome}, {'k': 'mapLocation', 'v': mapLocation}, {'k': 'geneType', 'v': geneType}, {'k': 'version', 'v': 'NA'}, {'k': 'source', 'v': 'ncbi'}, {'k': 'licence', 'v': 'NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM gene) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'protein' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'sequence', 'v': sequence}, {'k': 'synonyms', 'v': synonyms}, {'k': 'comments', 'v': comments}, {'k': 'geneName', 'v': geneName}, {'k': 'taxid', 'v': taxid}, {'k': 'version', 'v': 'release 2022_01'}, {'k': 'source', 'v': 'uniprot'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein) WHERE id IS NOT NULL AND id <> ''
