"""Ready-made jobs that read a folder of tables (``batch``) or run the
streaming queries over it (``streams``)."""
