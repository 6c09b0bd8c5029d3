"""Test data builders and slow but simple reference implementations for verifying the library."""
