"""Writers that publish script files and tables atomically."""
