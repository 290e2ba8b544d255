"""Jobs. Each public function takes ``(spark, store, ...)`` where ``store`` is the folder of raw clinic tables
(or a ``SourceTables``) and returns a lazy DataFrame; sinks write and return what they wrote."""
