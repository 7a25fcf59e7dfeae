"""JVM-native column expressions that work in both batch and streaming queries."""
