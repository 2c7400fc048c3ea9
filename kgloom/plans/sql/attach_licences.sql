-- Licence of each asserting source, as node and as edge source.
WITH lic(k, v) AS (VALUES ('drugbank_node', 'CC BY-NC 4.0'), ('mondo_node', 'CC BY 4.0'), ('drugcentral_edge', 'CC BY-SA 4.0'), ('ctd_edge', 'NA'), ('uniprot_node', 'CC BY 4.0'), ('ncbi_node', 'NA'), ('reactome_node', 'CC0 1.0 Universal'), ('mondo_edge', 'CC BY 4.0'), ('omim_edge', 'https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt'), ('disgenet_edge', 'CC BY-NC-SA 4.0'), ('uniprot_edge', 'CC BY 4.0'), ('reactome_edge', 'CC0 1.0 Universal'), ('biogrid_edge', 'MIT'), ('iid_edge', 'NA'), ('intact_edge', 'NA')), s AS (SELECT DISTINCT unnest(string_split(assertedBy, '|')) AS source FROM gene_associated_with_disorder WHERE assertedBy IS NOT NULL AND assertedBy <> ''), kinds(kind) AS (VALUES ('node'), ('edge')) SELECT s.source, kinds.kind, coalesce(lic.v, 'Unknown') AS licence FROM s CROSS JOIN kinds LEFT JOIN lic ON lic.k = s.source || '_' || kinds.kind
