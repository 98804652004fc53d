"""Tables and reports built on the staged transactions and the account history."""
