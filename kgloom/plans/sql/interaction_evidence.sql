-- Every binary interaction flattened into twenty fields.
WITH seeds AS (SELECT id FROM mi_nodes WHERE list_contains(labels, 'GraphBinaryInteractionEvidence')),
node AS (SELECT * FROM mi_nodes),
hop AS (SELECT e.src, e.dst, e.label, sn.labels AS src_labels, dn.labels AS dst_labels FROM mi_edges e JOIN node sn ON sn.id = e.src JOIN node dn ON dn.id = e.dst),
req AS (SELECT h1.src AS n, dn.shortName AS source FROM hop h1 JOIN hop h2 ON h2.src = h1.dst AND h2.label = 'database' AND list_contains(h2.dst_labels, 'GraphCvTerm')
        JOIN node dn ON dn.id = h2.dst
        WHERE h1.label = 'identifiers' AND list_contains(h1.dst_labels, 'GraphXref') AND h1.src IN (SELECT id FROM seeds)),
ia AS (SELECT h1.src AS n, h1.dst AS a, tn.shortName AS typ_a FROM hop h1 JOIN hop h2 ON h2.src = h1.dst AND h2.label = 'interactorType' AND list_contains(h2.dst_labels, 'GraphCvTerm')
       JOIN node tn ON tn.id = h2.dst WHERE h1.label = 'interactorA' AND list_contains(h1.dst_labels, 'GraphInteractor')),
ib AS (SELECT h1.src AS n, h1.dst AS b, tn.shortName AS typ_b FROM hop h1 JOIN hop h2 ON h2.src = h1.dst AND h2.label = 'interactorType' AND list_contains(h2.dst_labels, 'GraphCvTerm')
       JOIN node tn ON tn.id = h2.dst WHERE h1.label = 'interactorB' AND list_contains(h1.dst_labels, 'GraphInteractor')),
xdb AS (SELECT h1.src AS who, dn.shortName AS db FROM hop h1 JOIN hop h2 ON h2.src = h1.dst AND h2.label = 'database' AND list_contains(h2.dst_labels, 'GraphCvTerm')
        JOIN node dn ON dn.id = h2.dst WHERE h1.label = 'preferredIdentifier' AND list_contains(h1.dst_labels, 'GraphXref')),
pa AS (SELECT src AS n, dst AS ap FROM hop WHERE label = 'BIE_PARTICIPANTA' AND list_contains(dst_labels, 'GraphEntity')),
pb AS (SELECT src AS n, dst AS bp FROM hop WHERE label = 'BIE_PARTICIPANTB' AND list_contains(dst_labels, 'GraphEntity')),
role AS (SELECT h.src AS p, rn.shortName AS role FROM hop h JOIN node rn ON rn.id = h.dst WHERE h.label = 'biologicalRole' AND list_contains(h.dst_labels, 'GraphCvTerm')),
idm AS (SELECT src AS p, dst AS idm FROM hop WHERE label = 'identificationMethods' AND list_contains(dst_labels, 'GraphCvTerm')),
nt AS (SELECT src AS n, dst AS nt FROM hop WHERE label = 'interactionType' AND list_contains(dst_labels, 'GraphCvTerm')),
ex AS (SELECT src AS n, dst AS e FROM hop WHERE label = 'experiment' AND list_contains(dst_labels, 'GraphExperiment')),
ce AS (SELECT h.src AS n, cn.shortName AS expansion, cn.mIIdentifier AS expansion_id FROM hop h JOIN node cn ON cn.id = h.dst WHERE h.label = 'complexExpansion' AND list_contains(h.dst_labels, 'GraphCvTerm')),
nc AS (SELECT n, cn.miscore AS mi_score FROM (SELECT src AS n, dst AS c FROM mi_edges WHERE label = 'interactions' UNION ALL SELECT dst AS n, src AS c FROM mi_edges WHERE label = 'interactions') l
       JOIN node cn ON cn.id = l.c AND list_contains(cn.labels, 'GraphClusteredInteraction')),
pub AS (SELECT dst AS e, src AS p FROM hop WHERE label = 'PUB_EXP' AND list_contains(src_labels, 'GraphPublication')),
host AS (SELECT src AS e, dst AS o FROM hop WHERE label = 'hostOrganism' AND list_contains(dst_labels, 'GraphOrganism')),
det AS (SELECT src AS e, dst AS d FROM hop WHERE label = 'interactionDetectionMethod' AND list_contains(dst_labels, 'GraphCvTerm'))
SELECT req.n, req.source, nt.nt, nc.mi_score, ce.expansion, ce.expansion_id,
  ia.a, xa.db AS src_a, ia.typ_a, ra.role AS role_a, ma.idm AS idm_a,
  ib.b, xb.db AS src_b, ib.typ_b, rb.role AS role_b, mb.idm AS idm_b,
  ex.e, pub.p, host.o, det.d
FROM req
LEFT JOIN ia ON ia.n = req.n LEFT JOIN ib ON ib.n = req.n
LEFT JOIN pa ON pa.n = req.n LEFT JOIN pb ON pb.n = req.n
LEFT JOIN nt ON nt.n = req.n LEFT JOIN ex ON ex.n = req.n LEFT JOIN ce ON ce.n = req.n
LEFT JOIN nc ON nc.n = req.n
LEFT JOIN role ra ON ra.p = pa.ap LEFT JOIN role rb ON rb.p = pb.bp
LEFT JOIN idm ma ON ma.p = pa.ap LEFT JOIN idm mb ON mb.p = pb.bp
LEFT JOIN xdb xa ON xa.who = ia.a LEFT JOIN xdb xb ON xb.who = ib.b
LEFT JOIN pub ON pub.e = ex.e LEFT JOIN host ON host.e = ex.e LEFT JOIN det ON det.e = ex.e
