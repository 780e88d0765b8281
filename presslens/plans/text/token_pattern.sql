-- A word, perhaps hyphenated, or any one other visible character.
'[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[^ \t-\r]'
