from bankflow.cli import main

main()
