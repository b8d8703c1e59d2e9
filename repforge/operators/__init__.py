"""Table operators (``DataFrame -> DataFrame``) built from native Spark plans."""
