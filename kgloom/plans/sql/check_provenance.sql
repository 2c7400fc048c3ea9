-- Records lacking provenance: none for the built-in classes.
SELECT CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS VARCHAR) AS class, CAST(NULL AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS problem WHERE false
