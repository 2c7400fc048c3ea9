-- Each interactor and the database of its preferred identifier, all or nothing.
SELECT s.id AS n, p.d, p.src FROM (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphInteractor')) s
LEFT JOIN (SELECT e1.src AS n, e2.dst AS d, dn.shortName AS src FROM mi_edges e1 JOIN mi_edges e2 ON e2.src = e1.dst AND e2.label = 'database'
  JOIN mi_nodes dn ON dn.id = e2.dst WHERE e1.label = 'preferredIdentifier') p ON p.n = s.id
