"""Column expressions shared by the operators.  All run inside the JVM except the HTML
fragment parser, which is the package's single Python stage."""
