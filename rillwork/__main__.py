from rillwork.cli import main

main()
