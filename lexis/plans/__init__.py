"""End-to-end jobs (``jobs``) and the catalogue of runs over a folder of tables
(``runs``), each a single lazy plan or a short chain of written stages."""
