-- Present declared properties of every drug row.
SELECT row, property, value FROM (SELECT primaryDomainId AS row, 'displayName' AS property, displayName AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'allDatasets' AS property, allDatasets AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'casNumber' AS property, casNumber AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'description' AS property, description AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'domainIds' AS property, domainIds AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'drugCategories' AS property, drugCategories AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'drugGroups' AS property, drugGroups AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'indication' AS property, indication AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'iupacName' AS property, iupacName AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'primaryDataset' AS property, primaryDataset AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'sequences' AS property, sequences AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'synonyms' AS property, synonyms AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'inchi' AS property, inchi AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'molecularFormula' AS property, molecularFormula AS value FROM drug UNION ALL SELECT primaryDomainId AS row, 'smiles' AS property, smiles AS value FROM drug) WHERE value IS NOT NULL AND value <> ''
