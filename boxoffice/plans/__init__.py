"""Jobs and entry points that read a folder of tables and run the operators."""
