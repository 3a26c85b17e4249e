from switchtally.cli import main

main()
