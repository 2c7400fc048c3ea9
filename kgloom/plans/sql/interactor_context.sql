-- Each typed interactor with organism and source database.
WITH s AS (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphInteractor')),
t AS (SELECT e.src AS n, tn.shortName AS typ FROM mi_edges e JOIN mi_nodes tn ON tn.id = e.dst WHERE e.label = 'interactorType'),
o AS (SELECT e.src AS n, e.dst AS o FROM mi_edges e JOIN mi_nodes onode ON onode.id = e.dst AND list_contains(onode.labels, 'GraphOrganism') WHERE e.label = 'organism'),
d AS (SELECT e1.src AS n, dn.shortName AS src FROM mi_edges e1 JOIN mi_edges e2 ON e2.src = e1.dst AND e2.label = 'database' JOIN mi_nodes dn ON dn.id = e2.dst WHERE e1.label = 'preferredIdentifier')
SELECT s.id AS n, o.o, t.typ, d.src FROM s JOIN t ON t.n = s.id LEFT JOIN o ON o.n = s.id LEFT JOIN d ON d.n = s.id
