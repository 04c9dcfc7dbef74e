"""Jobs that read and write the data layers under one root folder."""
