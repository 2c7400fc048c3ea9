-- Each interaction and its clustered interactions either way, with score.
SELECT s.id AS n, c.c, c.mi_score FROM (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphBinaryInteractionEvidence')) s
LEFT JOIN (
  SELECT l.n, l.c, cn.miscore AS mi_score FROM (
    SELECT src AS n, dst AS c FROM mi_edges WHERE label = 'interactions'
    UNION ALL SELECT dst AS n, src AS c FROM mi_edges WHERE label = 'interactions' AND src <> dst) l
  JOIN mi_nodes cn ON cn.id = l.c AND list_contains(cn.labels, 'GraphClusteredInteraction')) c ON c.n = s.id
