-- Each experiment and the publications pointing at it.
SELECT s.id AS e, p.p FROM (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphExperiment')) s
LEFT JOIN (SELECT e.dst, e.src AS p FROM mi_edges e JOIN mi_nodes pn ON pn.id = e.src AND list_contains(pn.labels, 'GraphPublication') WHERE e.label = 'PUB_EXP') p ON p.dst = s.id
