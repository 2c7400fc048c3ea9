-- Interaction -identifiers-> xref -database-> term paths.
SELECT e1.src AS n, e1.dst AS x, e2.dst AS d, dn.shortName AS source
FROM mi_edges e1 JOIN mi_nodes nn ON nn.id = e1.src AND list_contains(nn.labels, 'GraphBinaryInteractionEvidence')
JOIN mi_nodes xn ON xn.id = e1.dst AND list_contains(xn.labels, 'GraphXref')
JOIN mi_edges e2 ON e2.src = e1.dst AND e2.label = 'database'
JOIN mi_nodes dn ON dn.id = e2.dst AND list_contains(dn.labels, 'GraphCvTerm')
WHERE e1.label = 'identifiers'
