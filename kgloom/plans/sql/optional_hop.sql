-- Each interactor and its organism, null where none.
SELECT s.id AS n, o.o FROM (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphInteractor')) s
LEFT JOIN (SELECT e.src, e.dst AS o FROM mi_edges e JOIN mi_nodes t ON t.id = e.dst AND list_contains(t.labels, 'GraphOrganism') WHERE e.label = 'organism') o ON o.src = s.id
