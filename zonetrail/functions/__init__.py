"""Column expressions for domain names, lookup outcomes and record text. All run natively in the JVM."""
