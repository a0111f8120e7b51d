-- The including statement's `store`.
FROM store
