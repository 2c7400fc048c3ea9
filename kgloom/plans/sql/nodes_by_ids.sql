-- Nodes that are interactor A of some interaction.
SELECT * FROM mi_nodes WHERE id IN (SELECT dst FROM mi_edges WHERE label = 'interactorA')
